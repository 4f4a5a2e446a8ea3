-- point_in_time_panel: the tidy panel of the lines that were known at 1 July of each year, newest known versions only.
WITH asked AS (SELECT make_timestamptz(y::BIGINT, 7, 1, 0, 0, 0, 'UTC') AS as_of FROM range(2011, 2021) t(y)),
known AS (
  SELECT a.as_of, l.*, max(VERSAO) OVER (PARTITION BY a.as_of, CD_CVM, DT_REFER, source_file) AS newest
  FROM asked a JOIN filing_lines l ON l.received_at < a.as_of),
kept AS (SELECT * FROM known WHERE VERSAO = newest AND ORDEM_EXERC = 'ÚLTIMO' AND length(CD_CONTA) <= 4),
latest AS (SELECT as_of, max(DT_REFER) AS DT_REFER FROM kept GROUP BY as_of),
layout AS (SELECT DISTINCT as_of, CD_CONTA FROM kept JOIN latest USING (as_of, DT_REFER)),
cells AS (
  SELECT as_of, DT_REFER, CD_CVM, CD_CONTA, avg(VL_CONTA)::DOUBLE AS value
  FROM kept JOIN layout USING (as_of, CD_CONTA)
  GROUP BY ALL HAVING count(VL_CONTA) > 0)
SELECT as_of, DT_REFER, CD_CVM, map_from_entries(list(struct_pack(k := CD_CONTA, v := value) ORDER BY CD_CONTA)) AS cells
FROM cells GROUP BY as_of, DT_REFER, CD_CVM
