WITH RECURSIVE keyed AS (
    SELECT id, company_id, lower(trim(contact_email, ' ')) AS email,
           regexp_replace(contact_phone, '[^0-9]', '', 'g') AS phone
    FROM suppliers
), links AS (
    SELECT a.id, b.id AS other FROM keyed a JOIN keyed b USING (company_id)
    WHERE a.email = b.email AND contains(a.email, '@') OR a.phone = b.phone AND length(a.phone) >= 7
), connected (id, other) AS (
    SELECT id, id FROM suppliers
    UNION
    SELECT c.id, l.other FROM connected c JOIN links l ON l.id = c.other
)
SELECT id AS supplier_id, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY id
