"""Jobs: each reads the stored tables of a data folder and runs one query
or pipeline over them."""
