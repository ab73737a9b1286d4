@merged_bridge(production_countries, country_name)
