-- uses: shared_blocks
SELECT messy_id, canonical_id, count(*)::INT AS shared_keys FROM shared_blocks GROUP BY ALL
