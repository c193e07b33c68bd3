"""Query plan building blocks for the operators, giving exact results on very large or skewed data."""
