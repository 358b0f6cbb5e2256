-- uses: wanted_lists = campaign_members, packed_lists
SELECT request_id, customer_id, article_ids FROM wanted_lists JOIN packed_lists USING (customer_id, n)
