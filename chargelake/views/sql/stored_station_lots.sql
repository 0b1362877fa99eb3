-- uses: named_assets
SELECT asset_id, district_name, lote FROM named_assets
