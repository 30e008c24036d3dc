"""Jobs taking (spark, tables_dir) and returning the DataFrame they produce."""
