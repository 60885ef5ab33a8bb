"""The economic monitor: one workbook per indicator, a sheet per frequency, a column per country."""
