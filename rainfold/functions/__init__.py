"""Column expressions: JSON shredding, casts, text cleaning and list splitting."""
