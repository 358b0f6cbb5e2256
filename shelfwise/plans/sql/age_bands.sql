SELECT * FROM (VALUES ('18-25', 0, 25), ('26-35', 25, 35), ('36-45', 35, 45), ('46-55', 45, 55), ('55+', 55, 100))
    bands(band, above, up_to)
