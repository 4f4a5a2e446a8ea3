-- parent_child_check: DuckDB statement of the expected rows, over the stored tables as views.
WITH cells AS (SELECT DT_REFER, CD_CVM, CD_CONTA, avg(VL_CONTA)::DOUBLE AS value FROM filing_lines
               WHERE ORDEM_EXERC = 'ÚLTIMO' GROUP BY ALL HAVING count(VL_CONTA) > 0),
ch AS (SELECT DT_REFER, CD_CVM, regexp_extract(CD_CONTA, '^(.+)\.[^.]+$', 1) AS parent,
              sum(value) AS children_sum, count(*) AS children
       FROM cells WHERE regexp_extract(CD_CONTA, '^(.+)\.[^.]+$', 1) <> '' GROUP BY ALL)
SELECT c.DT_REFER, c.CD_CVM, c.CD_CONTA, c.value AS parent_value, ch.children_sum, ch.children,
       c.value - ch.children_sum AS difference
FROM cells c JOIN ch ON ch.DT_REFER = c.DT_REFER AND ch.CD_CVM = c.CD_CVM AND ch.parent = c.CD_CONTA
