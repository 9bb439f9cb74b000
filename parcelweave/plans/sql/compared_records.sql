-- uses: link_records, standardize_addresses
SELECT * FROM link_records JOIN standardize_addresses USING (dataset, gid)
