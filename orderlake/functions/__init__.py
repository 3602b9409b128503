"""Column expressions shared by the operators: parsing of landed text,
rounding of money, status grouping and distribution functions."""
