-- uses: current_state
SELECT meta_full_name, * EXCLUDE (meta_full_name) FROM current_state
