"""Column expressions: text cleaners, date parsing and fixed word lists."""
