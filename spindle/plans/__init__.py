"""Jobs that bind the operators to named tables in a folder, and their report-writing entry points."""
