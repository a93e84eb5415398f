"""Column expressions: document parsing and validity rules, dates, word counts and rates."""
