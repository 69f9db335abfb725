-- uses: box_cells
SELECT *, regexp_replace(
    if(coalesce(top, '') = coalesce(sub, ''), coalesce(top, ''), concat(top, ' ', sub)),
    '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS header_name
FROM box_cells
