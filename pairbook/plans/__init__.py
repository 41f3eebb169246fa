"""Jobs over a folder of landed tables, one function per job."""
