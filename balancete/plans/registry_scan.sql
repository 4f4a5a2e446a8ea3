-- registry_scan: registry rows of active share-trading companies with every column, repeated rows kept.
SELECT * FROM filer_registry WHERE SIT = 'ATIVO' AND CATEG_REG = 'Categoria A'
