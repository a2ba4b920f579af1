-- uses: bed_file_selection, workforce_sheet_validation
WITH reasons AS (
    SELECT file_id, if(status = 'used', 'no_sheet', status) AS reason
    FROM bed_file_selection
    WHERE status != 'used' OR file_id NOT IN (SELECT file_id FROM sheet_cells WHERE sheet LIKE '%Trust by Sector')
    UNION ALL
    SELECT file_id, status FROM workforce_sheet_validation WHERE status != 'ok'
)
SELECT file_id, publisher, folder, file_name, reason FROM reasons JOIN landed_files USING (file_id)
