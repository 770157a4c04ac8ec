SELECT * FROM source_requests SEMI JOIN first_load USING (seq)
