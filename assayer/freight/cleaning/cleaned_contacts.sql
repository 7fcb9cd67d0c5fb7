WITH cleaned AS (
    SELECT customer_id, email AS stored_email, phone AS stored_phone,
        nullif(regexp_extract(
            lower(regexp_replace(email, '[ \t\n\r]', '', 'g')), '^[a-z0-9._-]+@[a-z0-9-]+(\.[a-z0-9-]+)+$'
        ), '') AS email,
        nullif(regexp_extract(
            regexp_replace(regexp_replace(phone, '[^0-9+]', '', 'g'), '^00', '+'), '^\+[0-9]{8,15}$'
        ), '') AS phone
    FROM freight_customers
)
SELECT customer_id,
    email, CASE WHEN stored_email IS NULL THEN 'missing' WHEN email IS NULL THEN 'invalid'
        WHEN email = stored_email THEN 'unchanged' ELSE 'repaired' END AS email_state,
    phone, CASE WHEN stored_phone IS NULL THEN 'missing' WHEN phone IS NULL THEN 'invalid'
        WHEN phone = stored_phone THEN 'unchanged' ELSE 'repaired' END AS phone_state
FROM cleaned
