"""Column expressions shared by the jobs: cleaning, keys, parsing and string measures."""
