-- Inverse Transverse Mercator; the latitude is found from the conformal one by iteration.
WITH ellipsoid AS (
    SELECT
        1 / (2 * 298.257222101e0 - 1) AS n,
        2 * sqrt(n) / (1 + n) AS e,
        0.999975e0 * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
        radians(36 + 40 / 60) AS lat0,
        lat0 - (3 * n / 2 - 9 * n ^ 3 / 16) * sin(2 * lat0)
            + (15 * n ^ 2 / 16 - 15 * n ^ 4 / 32) * sin(4 * lat0)
            - 35 * n ^ 3 / 48 * sin(6 * lat0) + 315 * n ^ 4 / 512 * sin(8 * lat0) AS arc0,
        [
            n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360,
            n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440,
            17 * n ^ 3 / 480 - 37 * n ^ 4 / 840,
            4397 * n ^ 4 / 161280
        ] AS beta
), plane AS (
    SELECT
        *,
        x_coord BETWEEN 0 AND 2000000 AND y_coord BETWEEN 0 AND 2000000 AS valid,
        CASE WHEN valid THEN y_coord * 1200 / 3937 / radius + arc0 END AS xi,
        CASE WHEN valid THEN (x_coord * 1200 / 3937 - 300000) / radius END AS eta
    FROM buildings, ellipsoid
), sphere AS (
    SELECT
        *,
        xi - list_sum([b * sin(2 * j * xi) * cosh(2 * j * eta) FOR b, j IN beta]) AS north,
        eta - list_sum([b * cos(2 * j * xi) * sinh(2 * j * eta) FOR b, j IN beta]) AS east
    FROM plane
), isometric AS (
    SELECT *, atanh(sin(north) / cosh(east)) AS psi FROM sphere
)
SELECT
    gid,
    concat_ws(' ', label_hous, unit_name, pre_dir1, st_name1, suf_dir1, st_type1, 'CHICAGO IL')
        AS address,
    length(rtrim(address, ' ')) > 60 AS too_long,
    x_coord,
    y_coord,
    degrees(atan2(sinh(east), cos(north))) - (88 + 20 / 60) AS lng,
    degrees(asin(tanh(
        list_reduce([psi FOR i IN range(8)], lambda guess, start: start + e * atanh(e * tanh(guess)))
    ))) AS lat
FROM isometric
