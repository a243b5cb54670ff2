SELECT * FROM vendor_lines QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_path)
