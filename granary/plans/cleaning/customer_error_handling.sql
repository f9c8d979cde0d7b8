SELECT row_id, customer_id, errors, outcome,
       if(outcome = 'quarantined', email, new_email) AS email,
       if(outcome = 'quarantined', age, new_age) AS age,
       if(outcome = 'quarantined', phone, new_phone) AS phone
FROM @customer_repairs
