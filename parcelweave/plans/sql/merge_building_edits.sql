WITH winners AS (
    SELECT * FROM building_edits
    WHERE edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY gid ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * FROM buildings ANTI JOIN winners USING (gid)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_kind, edited_at, published_at) FROM winners WHERE edit_kind = 'upsert'
