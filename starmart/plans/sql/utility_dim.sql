-- uses: utility_by_zip
SELECT zip_code, utility_name, ownership, service_type FROM utility_by_zip
