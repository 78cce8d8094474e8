-- uses: menu_entries
SELECT * FROM menu_entries
QUALIFY row_number() OVER (
    PARTITION BY product_id, active_from ORDER BY seq DESC, entry_no DESC) = 1
