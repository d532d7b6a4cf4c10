SELECT * EXCLUDE (scope) FROM staged_scopes WHERE scope = 'both'
