SELECT unnest(['tsv', 'json']) AS file_format, symbol, company_name, tier, fact_sheet FROM listings
