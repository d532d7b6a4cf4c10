SELECT * EXCLUDE (scope) FROM mart_cells WHERE scope = 'pulled'
