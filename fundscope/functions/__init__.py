"""Column expressions shared by the operators, plus the HTML visible-text helper."""
