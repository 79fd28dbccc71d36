-- uses: staged_files
SELECT * EXCLUDE (meta_owner, meta_repo, watchers_count, archived) FROM staged_files
