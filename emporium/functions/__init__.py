"""Column expressions shared by the models: text cleaning, money, dates, rates."""
