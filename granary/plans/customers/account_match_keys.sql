-- The email key and the name-and-phone key of each account.
SELECT row_id, customer_id, lower(@strip(email)) AS address,
       CASE WHEN @is_email(address) THEN [address] END AS email_key,
       CASE WHEN @strip(first_name) <> '' AND @strip(last_name) <> '' AND length(@digits(phone)) >= 10
            THEN [lower(@strip(first_name)), lower(@strip(last_name)), right(@digits(phone), 10)] END AS phone_key
FROM customers_text
