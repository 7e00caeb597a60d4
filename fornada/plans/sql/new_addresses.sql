-- Addresses on dated order documents that the relational shop does not hold.
-- uses: address_first_seen
SELECT * FROM address_first_seen u
WHERE NOT EXISTS (
    SELECT 1 FROM shop_addresses a
    WHERE a.customer_nif = u.nif AND a.address IS NOT DISTINCT FROM u.address
      AND a.city IS NOT DISTINCT FROM u.city AND a.postal_code IS NOT DISTINCT FROM u.postal_code
)
