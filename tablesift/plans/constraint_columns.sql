-- Constraints of the audited owner joined to their columns on owner and name.
SELECT DISTINCT c.owner, c.table_name, c.constraint_name, c.constraint_type, cc.column_name, cc.position
  FROM (SELECT DISTINCT owner, constraint_name, constraint_type, table_name FROM dict_constraints WHERE owner = 'EMPLEO') c
  JOIN (SELECT DISTINCT owner, constraint_name, column_name, position FROM dict_cons_columns WHERE owner = 'EMPLEO') cc
  ON c.owner = cc.owner AND c.constraint_name = cc.constraint_name
