-- uses: judged_files
SELECT file_id, file_path, reason FROM judged_files WHERE reason IS NOT NULL
