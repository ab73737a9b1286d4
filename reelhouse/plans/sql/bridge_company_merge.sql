@merged_bridge(production_companies, company_name)
