SELECT * FROM (${csv_loadable_records})
