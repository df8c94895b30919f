"""The analyses, one function per question, from DataFrames to DataFrames."""
