-- uses: clean_devices, clean_firewalls
SELECT
    resource_id::VARCHAR AS resource_id, netbios_name0, is_virtual_machine0::VARCHAR AS is_virtual_machine0,
    display_name0, product_state0::VARCHAR AS product_state0
FROM clean_devices JOIN clean_firewalls USING (resource_id)
