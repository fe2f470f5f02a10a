SELECT *, (staff_numbers <= 32767 AND length(locality) <= 255 AND length(continent) <= 255)
            IS NOT FALSE AS fits
FROM {{clean_stores}}
