-- Registry rows of active companies in the share-trading category, repeated rows kept.
SELECT CNPJ_CIA, DENOM_SOCIAL, DENOM_COMERC, CD_CVM, SETOR_ATIV, PAIS, SIT, CATEG_REG
FROM filer_registry
WHERE SIT = 'ATIVO' AND CATEG_REG = 'Categoria A'
