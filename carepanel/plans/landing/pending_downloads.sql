-- uses: workbook_download_links, monthly_release_links, patient_file_catalogue
SELECT *
FROM (
    SELECT * FROM workbook_download_links
    UNION SELECT * FROM monthly_release_links
    UNION SELECT publisher, 'patients', url, file_name FROM patient_file_catalogue
)
ANTI JOIN landed_files USING (publisher, file_name)
