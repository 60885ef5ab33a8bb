"""Analysis of the monthly series in the indicator facts."""
