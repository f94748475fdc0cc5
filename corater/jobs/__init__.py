"""Job entry points that read input files and write output files."""
