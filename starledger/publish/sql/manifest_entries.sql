-- uses: readable_manifests
SELECT build_no, output_root, previous_build_no, unnest(files, recursive := true) FROM readable_manifests
