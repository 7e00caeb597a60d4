-- uses: new_addresses
SELECT * FROM new_addresses
