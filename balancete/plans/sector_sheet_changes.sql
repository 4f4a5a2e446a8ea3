-- Listing codes added, removed or moved between consecutive sector sheets.
WITH body AS (
    SELECT sheet_id, row_no, Sectors, Subsectors, Companies, Listing, Type,
           CASE WHEN Listing IS NULL THEN Companies END AS Segments
    FROM sector_sheets
    WHERE row_no >= 7
      AND NOT (Sectors IS NULL AND Subsectors IS NULL AND Companies IS NULL AND Listing IS NULL AND Type IS NULL)
), first_copies AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sheet_id, Sectors, Subsectors, Companies, Listing, Type
                                     ORDER BY row_no) AS copy_no
        FROM body)
    WHERE Listing IS NULL OR copy_no = 1
), filled AS (
    SELECT sheet_id, row_no,
           last_value(Sectors IGNORE NULLS) OVER w AS Sectors,
           last_value(Subsectors IGNORE NULLS) OVER w AS Subsectors,
           last_value(Segments IGNORE NULLS) OVER w AS Segments,
           last_value(Companies IGNORE NULLS) OVER w AS Companies,
           last_value(Listing IGNORE NULLS) OVER w AS Listing,
           last_value(Type IGNORE NULLS) OVER w AS Type
    FROM first_copies
    WINDOW w AS (PARTITION BY sheet_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), kept AS (
    SELECT * FROM filled
    WHERE coalesce(Sectors <> 'SECTORS', true) AND coalesce(Listing NOT IN ('CODE', 'LISTING'), true)
      AND coalesce(Segments <> Type, true)
), taxonomy AS (
    SELECT sheet_id, Listing, Sectors, Subsectors, Segments, Companies, Type FROM (
        SELECT *, row_number() OVER (PARTITION BY sheet_id, Listing ORDER BY row_no) AS n FROM kept)
    WHERE n = 1
)
, ids AS (
    SELECT sheet_id, lag(sheet_id) OVER (ORDER BY sheet_id) AS prev FROM (SELECT DISTINCT sheet_id FROM taxonomy)
), pairs AS (
    SELECT prev AS from_sheet, sheet_id AS to_sheet FROM ids WHERE prev IS NOT NULL
), old AS (
    SELECT p.from_sheet, p.to_sheet, t.* FROM pairs p JOIN taxonomy t ON t.sheet_id = p.from_sheet
), new AS (
    SELECT p.from_sheet, p.to_sheet, t.* FROM pairs p JOIN taxonomy t ON t.sheet_id = p.to_sheet
)
SELECT coalesce(o.from_sheet, n.from_sheet) AS from_sheet, coalesce(o.to_sheet, n.to_sheet) AS to_sheet,
       coalesce(o.Listing, n.Listing) AS Listing,
       CASE WHEN o.to_sheet IS NULL THEN 'added' WHEN n.to_sheet IS NULL THEN 'removed' ELSE 'moved' END AS change,
       o.Segments AS old_segment, n.Segments AS new_segment, o.Sectors AS old_sector, n.Sectors AS new_sector
FROM old o FULL OUTER JOIN new n ON o.to_sheet = n.to_sheet AND o.Listing IS NOT DISTINCT FROM n.Listing
WHERE o.to_sheet IS NULL OR n.to_sheet IS NULL
   OR o.Sectors IS DISTINCT FROM n.Sectors OR o.Subsectors IS DISTINCT FROM n.Subsectors
   OR o.Segments IS DISTINCT FROM n.Segments
