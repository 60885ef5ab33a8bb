"""Generic DataFrame-to-DataFrame operators, independent of any specific table or job."""
