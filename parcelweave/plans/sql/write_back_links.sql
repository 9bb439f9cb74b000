-- uses: building_links, prepare_buildings
SELECT gid, address, year_built, stories, bldg_condi, address_gid, match_confidence
FROM buildings JOIN prepare_buildings USING (gid) JOIN building_links USING (gid)
