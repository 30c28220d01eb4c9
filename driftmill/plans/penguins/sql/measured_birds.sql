-- The birds that have all four measurements.
SELECT * FROM penguin_raw
WHERE isfinite(bill_length_mm) AND isfinite(bill_depth_mm)
    AND isfinite(flipper_length_mm) AND isfinite(body_mass_g)
