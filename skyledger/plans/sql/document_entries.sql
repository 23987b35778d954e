-- Every object in the well-formed airport documents, as JSON.
SELECT * FROM (
    SELECT file_name, unnest(
        CASE WHEN json_type(document) = 'ARRAY' THEN document -> '$[*]' ELSE [document] END
    ) AS entry
    FROM (SELECT file_name, try_cast(body AS JSON) AS document FROM airport_documents)
)
WHERE json_type(entry) = 'OBJECT'
