-- The segment mart.
WITH features AS {{ customer_features }}, scored AS {{ tile_scored }}
FROM {{ segments_of_scored }}
