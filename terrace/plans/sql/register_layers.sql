SELECT layer AS database, table_name, row_count FROM @full_refresh@ AS i
