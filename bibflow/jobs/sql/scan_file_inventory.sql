-- Every stored file (no container or prefix restriction).
SELECT container, path, size_bytes, modified_at FROM stored_files
