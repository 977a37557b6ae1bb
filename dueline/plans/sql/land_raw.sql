SELECT file_name, file_id, strlen(coalesce(body, '')) AS byte_count,
    sha256(coalesce(body, '')) AS sha256
FROM export_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC, file_id DESC) = 1
