SELECT coalesce(sum(COLUMNS(* EXCLUDE (file, year))), 0)::BIGINT FROM per_file
