-- uses: open_posting_feed
SELECT feed.* REPLACE (skill_set AS skills)
FROM open_posting_feed AS feed JOIN posting_skill_lists USING (posting_key)
