-- Active issuers whose trade name is one of the company cells of the sector sheets.
SELECT CNPJ_CIA, DENOM_SOCIAL, DENOM_COMERC, CD_CVM, SETOR_ATIV, PAIS, SIT, CATEG_REG
FROM filer_registry
WHERE SIT = 'ATIVO' AND CATEG_REG = 'Categoria A'
  AND DENOM_COMERC IN (SELECT Companies FROM sector_sheets WHERE Companies IS NOT NULL)
