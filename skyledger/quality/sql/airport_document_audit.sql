-- uses: document_entries, load_airport_documents
SELECT *, entries - accepted AS rejected
FROM (
    SELECT file_name,
        (json_type(try_cast(body AS JSON)) IN ('ARRAY', 'OBJECT')) IS NOT TRUE AS is_malformed,
        (SELECT count(*) FROM document_entries e WHERE e.file_name = d.file_name) AS entries,
        (SELECT count(*) FROM load_airport_documents a WHERE a.file_name = d.file_name) AS accepted
    FROM airport_documents d
)
