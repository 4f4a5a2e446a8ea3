-- One row per sheet and listing code: the outline flattened by heading fill-down.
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
SELECT * FROM taxonomy
