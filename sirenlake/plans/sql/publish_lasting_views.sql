SELECT if(scope = 'raw', 'before', 'after') AS phase, * EXCLUDE (scope)
FROM mart_cells
WHERE scope IN ('raw', 'repulled')
