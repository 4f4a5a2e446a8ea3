-- duplicate_cells: DuckDB statement of the expected rows, over the stored tables as views.
SELECT DT_REFER, CD_CVM, CD_CONTA, count(*) AS lines, count(VL_CONTA) AS valued,
       count(DISTINCT VL_CONTA) AS distinct_values, min(VL_CONTA)::DOUBLE AS min_value,
       max(VL_CONTA)::DOUBLE AS max_value, avg(VL_CONTA)::DOUBLE AS mean_value
FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO' GROUP BY DT_REFER, CD_CVM, CD_CONTA HAVING count(*) >= 2
