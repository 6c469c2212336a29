SELECT * FROM channel_facts WHERE date >= DATE '2026-12-01' - INTERVAL 35 DAY AND date < DATE '2026-12-01'
