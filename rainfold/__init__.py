"""rainfold: a Spark warehouse that relates business reviews to daily weather.

Raw staging documents are shredded into a typed operational store, a star
schema is built on top, and reports, data-quality checks, graph analytics,
streaming loads and models run over it, all on Spark DataFrames.
"""

__version__ = "0.1.0"
